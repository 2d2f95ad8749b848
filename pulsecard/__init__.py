"""Patient-survey dashboards, goals and audits on Apache Spark."""

from pulsecard.config import SurveyProgram
from pulsecard.functions.dates import DateWindow
from pulsecard.session import build_session
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.warehouse import Warehouse

__all__ = [
    "DateWindow",
    "PublishedTable",
    "SurveyProgram",
    "Warehouse",
    "build_session",
]
