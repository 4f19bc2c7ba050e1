"""Run one corpus operator over a data folder and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm.plans import PLANS
from millrace.runtime import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one plan, in the active session if there is one."""
    parser = ArgumentParser("millrace.llm", description=__doc__)
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder")
    options = parser.parse_args(arguments)
    PLANS[options.plan](
        SparkSession.getActiveSession() or build_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
