"""Command-line interface. Run ``python -m threadpulse --help`` to list the commands."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from threadpulse.cli.arguments import build_parser
from threadpulse.cli.inputs import CommandInputs, UsageError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadpulse").setLevel(logging.INFO)
    try:
        options.run(CommandInputs(options))
    except UsageError as error:
        parser.error(str(error))
