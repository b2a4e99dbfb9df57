"""Run a corpus query from the command line."""

from tallyloom.cli import main
from tallyloom.llm import queries

main(modules=[queries])
