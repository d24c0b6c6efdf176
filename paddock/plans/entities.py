"""The six delivered entities of the racing results warehouse, as declarative specs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from paddock.sources import schemas

LINEAGE = ("source_file", "ingestion_timestamp")
AUDIT = ("created_timestamp", "updated_timestamp")


@dataclass(frozen=True)
class Entity:
    """How one feed is landed, conformed and keyed.

    ``renames`` maps delivered names to silver names; ``keys`` and
    ``title_cased`` use silver names.  ``key_filter`` and ``dedup`` describe
    the one-delivery conform (``key``: one row per key, ``row``: exact copies
    removed); the keyed upsert always drops NULL keys and keeps one row per key.
    ``partition_by`` is the silver column the upserted table is partitioned by.
    """

    name: str
    feed: str
    schema: StructType
    renames: dict[str, str]
    keys: tuple[str, ...]
    title_cased: tuple[str, ...]
    columns: tuple[str, ...]
    key_filter: bool
    dedup: str
    landing: str
    fmt: str
    partition_by: str | None = None
    dropped: tuple[str, ...] = field(default=("url",))

    @property
    def delivered_keys(self) -> tuple[str, ...]:
        back = {v: k for k, v in self.renames.items()}
        return tuple(back.get(k, k) for k in self.keys)


_SESSION_RENAMES = {
    "date": "race_date",
    "raceName": "race_name",
    "constructorId": "constructor_id",
    "driverId": "driver_id",
    "grid": "grid_position",
    "laps": "completed_laps",
    "number": "car_number",
    "position": "final_position",
    "positionText": "final_position_text",
}
_SESSION_COLUMNS = (
    "race_date",
    "race_name",
    "round",
    "season",
    "constructor_id",
    "driver_id",
    "grid_position",
    "completed_laps",
    "car_number",
    "points",
    "final_position",
    "final_position_text",
    "status",
)
SESSION_KEYS = ("season", "round", "constructor_id", "driver_id")

CIRCUITS = Entity(
    name="circuits",
    feed="circuit_feed",
    schema=schemas.CIRCUITS,
    renames={"circuitId": "circuit_id", "circuitName": "circuit_name", "lat": "latitude", "long": "longitude"},
    keys=("circuit_id",),
    title_cased=("circuit_name", "locality"),
    columns=("circuit_id", "circuit_name", "latitude", "longitude", "locality", "country"),
    key_filter=True,
    dedup="key",
    landing="circuits.csv",
    fmt="csv",
)

RACES = Entity(
    name="races",
    feed="race_feed",
    schema=schemas.RACES,
    renames={"raceName": "race_name", "date": "race_date", "circuitId": "circuit_id"},
    keys=("season", "round"),
    title_cased=("race_name",),
    columns=("season", "round", "race_name", "race_date", "circuit_id"),
    key_filter=False,
    dedup="key",
    landing="races.csv",
    fmt="csv",
    partition_by="season",
)

CONSTRUCTORS = Entity(
    name="constructors",
    feed="constructor_feed",
    schema=schemas.CONSTRUCTORS,
    renames={"constructorId": "constructor_id", "name": "constructor_name"},
    keys=("constructor_id",),
    title_cased=("nationality",),
    columns=("constructor_id", "constructor_name", "nationality"),
    key_filter=False,
    dedup="key",
    landing="constructors.json",
    fmt="json",
)

DRIVERS = Entity(
    name="drivers",
    feed="driver_feed",
    schema=schemas.DRIVERS,
    renames={"driverId": "driver_id", "dateOfBirth": "date_of_birth"},
    keys=("driver_id",),
    title_cased=("nationality",),
    columns=("driver_id", "driver_name", "date_of_birth", "nationality"),
    key_filter=False,
    dedup="key",
    landing="drivers.json",
    fmt="json",
)

RESULTS = Entity(
    name="results",
    feed="result_feed",
    schema=schemas.RESULTS,
    renames=_SESSION_RENAMES,
    keys=SESSION_KEYS,
    title_cased=("race_name",),
    columns=_SESSION_COLUMNS,
    key_filter=True,
    dedup="row",
    landing="results",
    fmt="json",
    partition_by="season",
)

SPRINTS = Entity(
    name="sprints",
    feed="sprint_feed",
    schema=schemas.SPRINTS,
    renames=_SESSION_RENAMES,
    keys=SESSION_KEYS,
    title_cased=("race_name",),
    columns=_SESSION_COLUMNS,
    key_filter=True,
    dedup="key",
    landing="sprints",
    fmt="json_array",
    partition_by="season",
)

ENTITIES = {e.name: e for e in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)}

# Nationality -> world region lookup: 45 pairs in six regions.  Keys are in the
# title case the silver tables produce (only the first letter after a space is
# upper case), so "Argentine-italian" and "East German" are spelt as matched.
NATIONALITY_REGIONS: dict[str, tuple[str, ...]] = {
    "Europe": (
        "American-italian", "Argentine-italian", "Austrian", "Belgian", "Belgium", "British",
        "Czech", "Danish", "Dutch", "East German", "Finnish", "French", "German", "Hungarian",
        "Irish", "Italian", "Liechtensteiner", "Monegasque", "Polish", "Portuguese", "Russian",
        "Spanish", "Swedish", "Swiss",
    ),
    "North America": ("American", "Canadian", "Mexican"),
    "South America": ("Argentine", "Brazilian", "Chilean", "Colombian", "Uruguayan", "Venezuelan"),
    "Africa": ("Rhodesian", "South African"),
    "Asia": ("Chinese", "Hong Kong", "Indian", "Indonesian", "Japanese", "Malaysian", "Thai"),
    "Oceania": ("Australian", "New Zealand", "New Zealander"),
}
