"""One-off reload jobs over a directory of input tables: write the catalogue, then apply all reloads.

These jobs use a temporary warehouse. The same calls work on a persistent warehouse, one batch at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.config import DEFAULT_RUN, Run
from trackwarden.models.inputs import read_deduplicated_tracks
from trackwarden.sources.tables import read_table
from trackwarden.storage.warehouse import Warehouse
