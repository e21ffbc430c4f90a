"""Access to the input tables of a data folder, and the derived frames that
most jobs start from (cleaned bronze, decoded records, split silver).

Everything here is lazy: the frames are plans over the Parquet inputs, and
Spark prunes columns and pushes filters into the scans of each job that uses
them. The contract and codebook are tiny lookup tables read once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.cleaning import clean
from caseflow.operators.sampling import DEFAULT_SEED, stratified_split
from caseflow.operators.transforms import decode_codes
from caseflow.sources.contracts import Codebook, Contract, load_codebook, load_contract
from caseflow.sources.landed import read_table
from caseflow.sources.layers import BRONZE, exists, layer_path, read_layer

CASE_RECORDS = "case_records"
CASE_LINES = "case_lines"
LANDING_ARCHIVES = "landing_archives"
CODE_LABELS = "code_labels"
LAYER_FIELDS = "layer_fields"


class Inputs:
    """The tables under one data folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def bronze_contract(self) -> Contract:
        return load_contract(self.table(LAYER_FIELDS), "bronze")

    @cached_property
    def silver_contract(self) -> Contract:
        return load_contract(self.table(LAYER_FIELDS), "silver")

    @cached_property
    def codebook(self) -> Codebook:
        return load_codebook(self.table(CODE_LABELS))

    def records(self) -> DataFrame:
        """``case_records`` as given, in bronze column order."""
        return self.table(CASE_RECORDS).select(*self.bronze_contract.names)

    def lines(self) -> DataFrame:
        return self.table(CASE_LINES)

    def cleaned(self) -> DataFrame:
        """Records without all-NULL rows, exact copies collapsed."""
        return clean(self.records())

    def bronze(self) -> DataFrame:
        """The bronze layer, when the data folder holds a written one; else cleaned records.

        Cleaning compares whole rows. Written once into the data folder, the layer
        spares every report that shuffle."""
        path = layer_path(self.root, BRONZE)
        if exists(self.spark, f"{path}/_SUCCESS"):
            return read_layer(self.spark, path, self.bronze_contract)
        return self.cleaned()

    def decoded(self, df: DataFrame | None = None) -> DataFrame:
        """Cleaned records with the five stratum columns decoded to labels."""
        return decode_codes(self.bronze() if df is None else df, self.codebook)

    def silver(self, bronze: DataFrame | None = None) -> DataFrame:
        """Decoded records tagged with their split (hash of the bronze row)."""
        bronze = self.bronze() if bronze is None else bronze
        tagged = stratified_split(bronze, seed=self.seed, key_columns=self.bronze_contract.names)
        return decode_codes(tagged, self.codebook)
