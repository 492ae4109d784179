"""Run one training-data operator over a folder of Parquet tables, and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forgelens.llm.chat import query_chat_formatting
from forgelens.llm.exact_dedup import query_exact_dedup
from forgelens.llm.license_scan import query_license_scan
from forgelens.llm.mixing import query_source_mixing
from forgelens.llm.near_dedup import query_near_dedup
from forgelens.llm.packing import query_best_fit_packing
from forgelens.llm.quality import query_quality_rules
from forgelens.llm.secret_scan import query_secret_scan
from forgelens.llm.substring_dedup import query_substring_dedup
from forgelens.llm.toxicity import query_toxicity
from forgelens.session import build_session

QUERIES = {
    "quality_rules": query_quality_rules,
    "exact_dedup": query_exact_dedup,
    "near_dedup": query_near_dedup,
    "substring_dedup": query_substring_dedup,
    "toxicity": query_toxicity,
    "secret_scan": query_secret_scan,
    "license_scan": query_license_scan,
    "chat_formatting": query_chat_formatting,
    "source_mixing": query_source_mixing,
    "best_fit_packing": query_best_fit_packing,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator selected on the command line."""
    parser = argparse.ArgumentParser(prog="forgelens.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels or conversations",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new Parquet folder for the result",
    )
    options = parser.parse_args(argv)
    QUERIES[options.name](spark or build_session(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
