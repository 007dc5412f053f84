"""Readers for a landing zone: JSON files under `raw`, written by `ingest` or an external system."""

import re
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.json_values import ISO_DAY, matches_fully
from barhouse.sources.tables import SCHEMAS, create_small_dataframe
from barhouse.storage.files import Folder
from barhouse.storage.objects import read_objects

# A run's combined data is a single file or several numbered chunks. The capture group is the run date.
_COMBINED_FILE_PATTERN = rf"({ISO_DAY})_all_stocks(?:_\d+)?\.json"


def read_landing_folder(
    spark: SparkSession, landing_dir: str, name_glob: str = "*"
) -> DataFrame:
    """Read the landed files matching `name_glob` as `landed_files` rows, one per file."""
    if not Folder(spark, landing_dir).last_name("raw"):
        return create_small_dataframe(spark, [], SCHEMAS["landed_files"])
    return read_objects(spark, landing_dir, "raw", name_glob)


def find_combined_run(
    spark: SparkSession, landing_dir: str, run_date: date | None = None
) -> date:
    """Return the latest run date that has a combined file, considering only `run_date` if given.

    File names with invalid dates are ignored. Raises `FileNotFoundError` if no combined file is found.
    """
    for name in Folder(spark, f"{landing_dir}/raw/combined").names_descending(
        f"{run_date or '*'}_all_stocks*.json"
    ):
        if match := re.fullmatch(_COMBINED_FILE_PATTERN, name):
            with suppress(ValueError):
                return date.fromisoformat(match[1])
    raise FileNotFoundError(
        f"No combined file for {run_date or 'any run'} in {landing_dir}."
    )


def read_combined_files(
    spark: SparkSession, landing_dir: str, run_date: date
) -> DataFrame:
    """Read the combined files for one run and add a `run_date` column."""
    files_df = read_objects(spark, landing_dir, "raw/combined", f"{run_date}_*.json")
    is_combined_file = matches_fully(
        F.col("object_key"), f"raw/combined/{_COMBINED_FILE_PATTERN}"
    )
    return files_df.filter(is_combined_file).withColumn("run_date", F.lit(run_date))
