"""Versioned data contracts for the silver and gold tables: columns, types, ranges and ownership."""

from __future__ import annotations

from dataclasses import dataclass

from tunelake.operators.silver import CORE_MEASURES, MEASURE_BOUNDS

_JSON_TYPES = {
    "string": "string",
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "boolean": "boolean",
    "timestamp_ntz": "string",
}


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str = "string"
    required: bool = False
    low: float | None = None
    high: float | None = None

    def json_schema(self) -> dict:
        json_type = _JSON_TYPES[self.data_type]
        constraints = {
            "type": json_type if self.required else [json_type, "null"],
            "format": "date-time" if self.data_type == "timestamp_ntz" else None,
            "minimum": self.low,
            "maximum": self.high,
            "x-sql-type": self.data_type,
        }
        return {
            keyword: value
            for keyword, value in constraints.items()
            if value is not None
        }


@dataclass(frozen=True)
class Contract:
    """A table's data contract. The first field is the primary key, and extra columns are not allowed."""

    layer: str
    name: str
    producer: str
    consumer: str
    fields: tuple[Field, ...]
    version: str = "1.0.0"
    owner: str = "catalogue data team"
    max_staleness_hours: float = 25

    @property
    def dataset(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def task_name(self) -> str:
        """The name of the task that writes this table, as logged by the scheduler."""
        return f"silver_{self.name}" if self.layer == "silver" else self.name

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def json_schema(self) -> dict:
        return {
            "$schema": "https://json-schema.org/draft/2020-12/schema",
            "title": self.dataset,
            "version": self.version,
            "x-ownership": {
                "owner": self.owner,
                "producer": self.producer,
                "consumer": self.consumer,
            },
            "type": "object",
            "properties": {field.name: field.json_schema() for field in self.fields},
            "required": self.required,
            "additionalProperties": False,
        }


_TRACK_ID = Field("track_id", required=True)
_ARTIST_ID = Field("artist_id", required=True)
_NAME = Field("name", required=True)
_GENRE = Field("primary_genre", required=True)
_POPULARITY = Field("popularity", "bigint", required=True, low=0, high=100)
_DURATION = Field("duration_ms", "bigint", low=0)
_TRACK_DETAIL_FIELDS = (
    _DURATION,
    Field("explicit", "boolean"),
    Field("primary_artist_id"),
    Field("primary_artist_name"),
    Field("album_id"),
    Field("album_name"),
    Field("release_date", "timestamp_ntz"),
)
_ARTIST_DETAIL_FIELDS = (Field("followers", "bigint", low=0), Field("genres"), _GENRE)
_MEASURE_FIELDS = (
    *(
        Field(name, "double", required=name in CORE_MEASURES, low=0, high=1)
        for name in MEASURE_BOUNDS
    ),
    Field("mode", "int", low=0, high=1),
    _DURATION,
)


def _silver_contract(name: str, *fields: Field) -> Contract:
    return Contract("silver", name, "bronze_to_silver", "silver_to_gold", fields)


def _gold_contract(name: str, *fields: Field) -> Contract:
    return Contract("gold", name, "silver_to_gold", "recommender and lookups", fields)


CONTRACTS = {
    contract.name: contract
    for contract in (
        _silver_contract(
            "tracks", _TRACK_ID, _NAME, _POPULARITY, *_TRACK_DETAIL_FIELDS
        ),
        _silver_contract("audio_features", _TRACK_ID, *_MEASURE_FIELDS),
        _silver_contract(
            "artists", _ARTIST_ID, _NAME, _POPULARITY, *_ARTIST_DETAIL_FIELDS
        ),
        _gold_contract(
            "dim_tracks",
            _TRACK_ID,
            _NAME,
            Field("track_popularity", "int", low=0, high=100),
            *_TRACK_DETAIL_FIELDS,
            _GENRE,
            Field("composite_popularity", "double", required=True, low=0, high=1),
        ),
        _gold_contract(
            "dim_artists",
            _ARTIST_ID,
            Field("artist_name", required=True),
            Field("popularity", "int", low=0, high=100),
            *_ARTIST_DETAIL_FIELDS,
        ),
        _gold_contract(
            "fact_audio_features",
            _TRACK_ID,
            Field("primary_artist_id", required=True),
            Field("album_id", required=True),
            *_MEASURE_FIELDS,
        ),
    )
}
GOLD_TABLES = tuple(
    name for name, contract in CONTRACTS.items() if contract.layer == "gold"
)
