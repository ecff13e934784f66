"""Where a sink writes: a file-backed table folder, or a Spark data source with options.

Connector formats (a columnar store over JDBC, a wide-column store, a graph store, a
document store) are named by the caller together with their options; the offline default
is a Parquet folder, so every sink can run and be read back without an external service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")


@dataclass(frozen=True)
class Target:
    """A sink destination.

    ``path`` is the folder for file formats. For a connector, ``options`` carries its
    settings and ``name_option`` names the option that holds the table or collection name
    (``dbtable`` for JDBC, ``table`` for a wide-column store, ``collection`` for a document
    store).
    """

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    name_option: str = "dbtable"

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def child(self, name: str) -> Target:
        """The same kind of target for one named table or collection."""
        if self.is_files:
            return Target(f"{self.path.rstrip('/')}/{name}", self.format, dict(self.options), self.name_option)
        return Target(self.path, self.format, {**self.options, self.name_option: name}, self.name_option)
