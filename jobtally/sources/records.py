"""A small record of a table's state that is replaced safely and never grows.

Two slots are written in turn. A write that is cut off damages only the older slot, so the
record before it still stands; reading looks at two files, however often the record was written.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from jobtally.session import path_exists, read_small_file, write_small_file

SLOTS = 2


def read_record(spark: SparkSession, folder: str) -> dict:
    """The newest complete record; empty if none was written yet."""
    found, damage = [], None
    for slot in range(SLOTS):
        path = f"{folder}/slot-{slot}.json"
        if path_exists(spark, path):
            try:
                found.append(json.loads(read_small_file(spark, path)))
            except (Py4JJavaError, ValueError) as error:
                damage = error
    if damage and not found:
        raise RuntimeError(f"no readable record in {folder}") from damage
    return max(found, key=lambda record: record["turn"], default={})


def write_record(spark: SparkSession, folder: str, values: dict) -> None:
    turn = read_record(spark, folder).get("turn", 0) + 1
    write_small_file(spark, f"{folder}/slot-{turn % SLOTS}.json", json.dumps(values | {"turn": turn}) + "\n", replace=True)
