"""Spatiotemporal hot spot analysis of geolocated events on Apache Spark."""

import sys

from pyspark import cloudpickle

from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.layers import DateSteps, DayOfMonth, HourOfDay, HourOfWeek, HourSteps
from embergrid.operators.gi_star import find_hotspots

__all__ = [
    "NEW_YORK",
    "DateSteps",
    "DayOfMonth",
    "Envelope",
    "Grid",
    "HourOfDay",
    "HourOfWeek",
    "HourSteps",
    "find_hotspots",
]

# Serialize the few numpy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
