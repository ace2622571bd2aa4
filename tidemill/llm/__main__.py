"""Run a corpus operator with ``python -m tidemill.llm``."""

from tidemill.cli import main
from tidemill.llm.commands import COMMANDS

main(jobs=COMMANDS)
