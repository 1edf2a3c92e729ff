"""Set up, load, check, extract and report on an orders table."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from ordermill.cli import extracting, following, loading, merging, reporting, upkeep
from ordermill.session import build_session

log = logging.getLogger("ordermill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success or 1 if a read or write failed; failed quality checks alone return 0."""
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for module in (loading, extracting, reporting, merging, following, upkeep):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(f"ordermill-{options.command}"), options)
    except (PySparkException, Py4JError, OSError, RuntimeError, ValueError) as error:
        database = getattr(options, "database", None)
        log.error(
            "%s failed: %s",
            options.command,
            database.redact(str(error)) if database else error,
        )
        return 1
    return 0
