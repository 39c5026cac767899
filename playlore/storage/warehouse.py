"""The directory layout shared by the daily jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """The paths of all tables under one root directory."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/raw/listens"

    @property
    def catalog(self) -> str:
        return f"{self.root}/raw/catalog"

    @property
    def rejects(self) -> str:
        return f"{self.root}/raw/rejects"

    @property
    def open_windows(self) -> str:
        """The path of the pending ingestion windows for users whose fetch failed."""
        return f"{self.root}/open_windows"

    @property
    def mark(self) -> str:
        return f"{self.root}/ingestion_state"

    @property
    def attributes(self) -> str:
        """The parent directory of the published charts, genre listens and sessions."""
        return f"{self.root}/attributes"

    def stream(self, name: str) -> str:
        """Return the directory for a streaming job's tables and checkpoint."""
        return f"{self.root}/streams/{name}"
