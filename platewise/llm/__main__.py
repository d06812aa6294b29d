"""Entry point for running a corpus query: ``python -m platewise.llm NAME CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from platewise.llm import queries
from platewise.session import build_session
from platewise.sinks.tables import publish_table


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a query, writing its result to ``OUTPUT/result`` and any files it generates to ``OUTPUT/files``."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(prog="platewise.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in queries_by_name.items():
        query_parser = subparsers.add_parser(name, help=inspect.getdoc(query))
        query_parser.add_argument(
            "corpus", help="the folder that holds the input tables"
        )
        query_parser.add_argument("output")
    options = parser.parse_args(arguments)

    query = queries_by_name[options.name]
    out_dir_args = (
        [f"{options.output}/files"]
        if "out_dir" in inspect.signature(query).parameters
        else []
    )
    publish_table(
        query(spark or build_session(), options.corpus, *out_dir_args),
        f"{options.output}/result",
    ).show()


if __name__ == "__main__":
    main()
