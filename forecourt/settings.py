"""The CLI settings file, and the folder layout derived from it."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from string import Template

from forecourt.operators.refresh import REFRESH_HOURS
from forecourt.sites import SITE_A, SITE_B, Site
from forecourt.sources.card_files import CardFolder, CardSource, PackedFiles
from forecourt.sources.dispositions import KEEP, validate_actions
from forecourt.sources.warehouse import Warehouse

CARD_SOURCES = ("files", "packed")


@dataclass(frozen=True)
class Settings:
    """Where the jobs read and write, and how. `forecourt.example.toml` explains each setting."""

    data_dir: str
    base: str
    card_source: str = "files"
    json_lines: bool = True
    file_format: str = "parquet"
    tables: str = "*"
    preview: bool = False
    on_valid: str = KEEP
    on_rejected: str = KEEP
    max_files: int = 100
    trigger_seconds: float = 10
    state_partitions: int = 200
    accept_late_cards: bool = False
    compacted_file_mib: int = 128
    refresh_hours: int = REFRESH_HOURS
    site_a_origin: str = SITE_A.origin
    site_b_origin: str = SITE_B.origin
    warehouse_table: str = "card_tokenized"
    warehouse: Warehouse | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_actions(self.on_valid, self.on_rejected)
        if self.card_source not in CARD_SOURCES:
            raise ValueError(
                f"card_source must be one of {CARD_SOURCES}, not {self.card_source!r}."
            )

    @property
    def site_a(self) -> Site:
        """Site A at the configured origin."""
        return replace(SITE_A, origin=self.site_a_origin)

    @property
    def site_b(self) -> Site:
        """Site B at the configured origin."""
        return replace(SITE_B, origin=self.site_b_origin)

    @property
    def landing(self) -> CardFolder:
        """The landing folder for site A's cards."""
        return CardFolder(self.base, json_lines=self.json_lines)

    @property
    def packed(self) -> PackedFiles:
        """The Parquet table that landed files are packed into."""
        return PackedFiles(self.folder("packed_data"), self.base)

    @property
    def source(self) -> CardSource:
        """The configured card source for the lake jobs."""
        return self.packed if self.card_source == "packed" else self.landing

    def folder(self, name: str) -> str:
        """Return the path of a folder under `base`."""
        return f"{self.base.rstrip('/')}/{name}"


def load_settings(path: str) -> Settings:
    """Load a TOML file. `${NAME}` in warehouse options expands from the environment, keeping secrets out of the file."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    try:
        if warehouse := config.get("warehouse"):
            raw_options = warehouse.get("options", {})
            options = {
                key: Template(str(value)).substitute(os.environ)
                for key, value in raw_options.items()
            }
            config["warehouse"] = Warehouse(**warehouse | {"options": options})
        return Settings(**config)
    except KeyError as error:
        raise ValueError(f"{path} needs the environment variable {error}.") from None
    except TypeError as error:
        raise ValueError(f"{path} has a missing or unknown setting: {error}") from None
