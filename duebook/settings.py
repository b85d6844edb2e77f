"""Deployment settings: the warehouse location and each company's inbox configuration."""

import tomllib
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import SparkSession

from duebook.sources.folders import Folder
from duebook.sources.inbox import Inbox


@dataclass(frozen=True)
class Settings:
    """The warehouse and processed folder paths, and each company's inbox."""

    warehouse: str
    processed: str
    inboxes: tuple[Inbox, ...]

    @classmethod
    def read(cls, path: str | Path) -> "Settings":
        """Read a TOML file with a table ``[inboxes.<company>]`` for each company.

        Raises ``ValueError`` for a missing or unknown key, so that a misspelt delimiter or
        encoding key does not silently fall back to its default.
        """
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        inbox_configs = config.pop("inboxes", {})
        try:
            inboxes = tuple(
                Inbox(company, **options) for company, options in inbox_configs.items()
            )
            return cls(inboxes=inboxes, **config)
        except (TypeError, LookupError) as error:
            raise ValueError(f"{path}: {error}") from error

    def qualified(self, spark: SparkSession) -> "Settings":
        """Return a copy with inbox and processed paths qualified by the cluster's file system."""
        inboxes = (
            replace(inbox, folder=Folder(spark, inbox.folder).uri)
            for inbox in self.inboxes
        )
        return replace(
            self, processed=Folder(spark, self.processed).uri, inboxes=tuple(inboxes)
        )
