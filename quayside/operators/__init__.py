"""Joins, latest-row picks, aggregations and transforms over typed rows."""
