"""A full-refresh table that keeps its previous versions readable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmscope.storage.files import (
    list_names,
    publishing,
    read_text_file,
    write_text_file,
)
from firmscope.storage.provenance import INPUTS_FILE, fingerprint


@dataclass(frozen=True)
class VersionedTable:
    """A directory of Parquet tables named ``<number>-<release>``; the highest number is live.

    Publishing is a single rename that never modifies previous versions, so a job can fail at any
    point without losing the live version or its backup. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def releases(self) -> list[str]:
        """Return the published release names, oldest first."""
        return [name.partition("-")[2] for name in list_names(self.spark, self.folder)]

    def path(self, age: int = 0) -> str:
        """Return the path of the live version, or of the one ``age`` versions before it."""
        version_dirs = list_names(self.spark, self.folder)
        if age >= len(version_dirs):
            raise FileNotFoundError(
                f"{self.folder} holds only {len(version_dirs)} versions"
            )
        return f"{self.folder}/{version_dirs[-1 - age]}"

    def live(self) -> DataFrame:
        """Read the latest version."""
        return self.spark.read.parquet(self.path())

    def backup(self) -> DataFrame:
        """Read the previous version."""
        return self.spark.read.parquet(self.path(age=1))

    def holds(self, release: str, input_hash: str) -> bool:
        """Return whether ``release`` is published; raise ``ValueError`` if its inputs differ."""
        if not release or "/" in release:
            raise ValueError(f"{release!r} cannot name a release")
        releases = self.releases()
        if release not in releases:
            return False
        path = self.path(age=len(releases) - 1 - releases.index(release))
        stored_hash = read_text_file(self.spark, f"{path}/{INPUTS_FILE}")
        if input_hash != (stored_hash or fingerprint(self.spark.read.parquet(path))):
            raise ValueError(f"{release!r} was already published from other inputs")
        return True

    def publish(self, df: DataFrame, release: str, input_hash: str = "") -> None:
        """Idempotently publish ``df`` as the live version.

        ``input_hash`` is the ``fingerprint`` of the source data. If omitted, a replay is detected
        by fingerprinting the rows. Reusing a release name for other data raises ``ValueError``.
        """
        new_hash = (
            fingerprint(df)
            if release in self.releases() and not input_hash
            else input_hash
        )
        if self.holds(release, new_hash):
            return
        versions = (
            int(name.partition("-")[0]) for name in list_names(self.spark, self.folder)
        )
        path = f"{self.folder}/{max(versions, default=0) + 1:06d}-{release}"
        with publishing(self.spark, path) as staging_path:
            df.write.parquet(staging_path)
            write_text_file(self.spark, f"{staging_path}/{INPUTS_FILE}", input_hash)
