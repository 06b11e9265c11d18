"""The corpus jobs as commands: ``python -m tickloom.llm JOB SOURCE``."""

from tickloom.cli import build_command_parser, run_command
from tickloom.llm.jobs import JOBS

run_command(
    build_command_parser(
        JOBS, "tickloom.llm", "Training data for language models."
    ).parse_args()
)
