"""Tests for the command-line interface."""

from datetime import date

import pytest

from lotgauge import cli
from lotgauge.catalog import named_queries
from tests.support import lot, values


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in named_queries())
