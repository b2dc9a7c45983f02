"""The command line lists and runs jobs."""

import os

from comptoir.cli import jobs, main
from tests.conftest import data_dir


def test_build_stops_at_the_gate(spark):
    assert main(["build", data_dir("sf0.001")]) == 2
