"""autotrove: Spark jobs for a used-car marketplace.

Profiles the raw listing scrape, cleans and segments it, reports on supply and
prices, benchmarks each listing against exact peer-group price quartiles and
flags underpriced listings; also processes the crawler's sighting feed.
"""

__version__ = "0.1.0"
