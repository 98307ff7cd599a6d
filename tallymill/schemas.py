"""Input schema definitions: column names, types and CSV headers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition: name, SQL type and CSV header.

    A feed record is malformed if it is missing a ``required`` value.
    """

    name: str
    type: str
    header: str
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema of a table that is also ingested as CSV.

    Set ``multi_line`` for tables whose quoted free-text fields may contain line breaks.
    """

    fields: tuple[Field, ...]
    multi_line: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    def only(self, *names: str) -> Layout:
        """Return a copy containing only the named columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )


RATINGS = Layout(
    (
        Field("user_id", "bigint", "userId"),
        Field("movie_id", "bigint", "movieId"),
        Field("rating", "double", "rating"),
        Field("unix_time", "bigint", "timestamp"),
    )
)

MOVIES = Layout(
    (
        Field("movie_id", "bigint", "movieId"),
        Field("title", "string", "title"),
        Field("genres", "string", "genres"),
    ),
    multi_line=True,
)

PASSENGERS = Layout(
    (
        Field("passenger_id", "bigint", "PassengerId"),
        Field("survived", "int", "Survived"),
        Field("pclass", "int", "Pclass"),
        Field("full_name", "string", "Name"),
        Field("sex", "string", "Sex"),
        Field("age", "double", "Age"),
        Field("sibsp", "int", "SibSp"),
        Field("parch", "int", "Parch"),
        Field("ticket", "string", "Ticket"),
        Field("fare", "double", "Fare"),
        Field("cabin", "string", "Cabin"),
        Field("embarked", "string", "Embarked"),
    ),
    multi_line=True,
)

FEED_LINES = Layout(
    (
        Field("line_id", "bigint", "line_id"),
        Field("received_at", "timestamp", "received_at", required=True),
        Field("line", "string", "line"),
    )
)

TRANSACTIONS = Layout(
    (
        Field("txn_id", "bigint", "txn_id", required=True),
        Field("user_id", "bigint", "user_id"),
        Field("txn_time", "timestamp", "txn_time"),
        Field("received_at", "timestamp", "received_at", required=True),
        Field("kind", "string", "kind"),
        Field("amount_cents", "bigint", "amount_cents"),
    )
)
