"""Command-line interface."""

import logging
import sys
from collections.abc import Sequence

from visitloom.cli.inputs import Inputs, UsageError
from visitloom.cli.parser import build_parser
from visitloom.operators.tasks import TaskError
from visitloom.schemas import SchemaMismatchError
from visitloom.sources.tables import TableNotFoundError
