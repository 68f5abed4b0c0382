"""Builders of small raw listing tables for tests (all values are made up)."""

from autotrove.schemas import RAW_LISTING_COLUMNS


def raw_row(**values):
    row = {c: None for c in RAW_LISTING_COLUMNS}
    row.update({"seller": "privat", "offerType": "Angebot", "abtest": "test", "monthOfRegistration": "1"})
    row.update(values)
    return tuple(row[c] for c in RAW_LISTING_COLUMNS)


def raw_frame(spark, rows):
    from autotrove.schemas import RAW_LISTING_SCHEMA

    return spark.createDataFrame(rows, RAW_LISTING_SCHEMA)
