"""The standard warehouse layout: five namespaces under one root folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from filmlake.plans import main, regional
from filmlake.plans.catalogue import Catalogue, open_catalogue
from filmlake.storage.namespace import Namespace

LAYER_NAMES = ("staging", "main", "regional", "reporting", "live")


@dataclass(frozen=True)
class Warehouse:
    """Namespaces named ``<prefix>_<layer>`` and stored in ``<folder>/<layer>``, each created on first use."""

    spark: SparkSession
    folder: str
    prefix: str = "films"
    n_buckets: int | None = None

    @cached_property
    def staging(self) -> Namespace:
        """The ingested source data and rejected lines for both catalogues."""
        return self._open("staging")

    @cached_property
    def main(self) -> Namespace:
        """The modeled tables and the views of the main catalogue."""
        return self._open("main")

    @cached_property
    def regional(self) -> Namespace:
        """The modeled tables of the regional catalogue."""
        return self._open("regional")

    @cached_property
    def reporting(self) -> Namespace:
        """The title profiles and cross-catalogue views. Opens both catalogues first, as the views depend on them."""
        self.catalogue()
        return self._open("reporting")

    @cached_property
    def live(self) -> Namespace:
        """The tables maintained by streaming jobs."""
        return self._open("live")

    def catalogue(self) -> Catalogue:
        """Return a catalogue for reports that reads the latest stored modeled tables and derives only the rest."""
        catalogue = open_catalogue(self.spark, self.staging)
        return catalogue.with_held(self.main, main.TABLES).with_held(
            self.regional, regional.TABLES
        )

    def _open(self, layer: str) -> Namespace:
        return Namespace(
            self.spark,
            f"{self.prefix}_{layer}",
            f"{self.folder}/{layer}",
            n_buckets=self.n_buckets,
        )
