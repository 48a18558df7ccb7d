"""Definitions of the three feeds: file names, columns, types, keys and tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, when

from fraudloom.functions import parsing


class Domain:
    """Parsing and validation rules for a warehouse column."""

    def parse(self, text: Column) -> Column:
        """Parse non-empty text into a typed value, returning null on failure."""
        raise NotImplementedError

    def problem(self, text: Column, value: Column) -> Column:
        """Return the validation error for non-empty `text` and its parsed `value`, or null if valid."""
        return when(value.isNull(), "unreadable")


@dataclass(frozen=True)
class TextDomain(Domain):
    """A string of at most `limit` characters, loaded unchanged."""

    limit: int

    def parse(self, text: Column) -> Column:
        return text

    def problem(self, text: Column, value: Column) -> Column:
        return when(length(text) > self.limit, "too_long")


@dataclass(frozen=True)
class Amount(Domain):
    """A monetary amount with two decimal places."""

    def parse(self, text: Column) -> Column:
        return parsing.parse_amount(text)

    def problem(self, text: Column, value: Column) -> Column:
        return when(
            value.isNull(),
            when(parsing.is_amount(text), "overflow").otherwise("unreadable"),
        )


@dataclass(frozen=True)
class TimestampDomain(Domain):
    """A timestamp in ISO format, falling back to the first matching Spark datetime pattern in `patterns`."""

    patterns: Sequence[str] = ()

    def parse(self, text: Column) -> Column:
        return coalesce(
            *(parsing.parse_time(text, pattern) for pattern in (None, *self.patterns))
        )


@dataclass(frozen=True)
class DateDomain(Domain):
    """A date in ISO format or one of `patterns`. Also accepts spreadsheet serial dates if `serials` is set."""

    patterns: Sequence[str] = ()
    serials: bool = True

    def parse(self, text: Column) -> Column:
        candidates = [parsing.parse_iso_day(text)]
        candidates += [
            parsing.parse_time(text, pattern).cast("date") for pattern in self.patterns
        ]
        if self.serials:
            candidates.append(parsing.parse_serial_day(text))
        return coalesce(*candidates)


@dataclass(frozen=True)
class Field:
    """A mapping from raw column `source` to target column `name`. `heading` is the file header, if not `source`."""

    source: str
    name: str
    domain: Domain
    heading: str | None = None

    def text(self) -> Column:
        """Return the raw text, or null if blank."""
        return parsing.blank_to_null(col(self.source))

    def parsed(self) -> Column:
        """Return the typed value, or null if blank or unparseable."""
        return self.domain.parse(self.text())

    def problem(self, value: Column) -> Column:
        """Return the validation error for the raw text and its parsed `value`, or null if valid or blank."""
        return when(
            col(self.source) != "", self.domain.problem(col(self.source), value)
        )


@dataclass(frozen=True)
class Feed:
    """A feed of files named `<kind>_DDMMYYYY.<extension>`, with its staging and target tables."""

    kind: str
    extension: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    staging_table: str
    target_table: str
    insert_only: bool

    @property
    def columns(self) -> list[str]:
        """The target column names."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key target column names."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def headings(self) -> dict[str, str]:
        """A mapping from raw column names to file headers."""
        return {field.source: field.heading or field.source for field in self.fields}

    def reading(self, domain_cls: type[Domain], **options) -> "Feed":
        """Return a copy with new options for one domain type, e.g. `reading(DateDomain, patterns=["d.M.y"])`."""
        fields = (
            (
                replace(field, domain=replace(field.domain, **options))
                if isinstance(field.domain, domain_cls)
                else field
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


# Names, headers and length limits match the bank's file interface and warehouse columns.
TRANSACTIONS = Feed(
    kind="transactions",
    extension="txt",
    fields=(
        Field("transaction_id", "trans_id", TextDomain(20)),
        Field("transaction_date", "trans_date", TimestampDomain()),
        Field("card_num", "card_num", TextDomain(30)),
        Field("oper_type", "oper_type", TextDomain(20)),
        Field("amount", "amt", Amount()),
        Field("oper_result", "oper_result", TextDomain(20)),
        Field("terminal", "terminal", TextDomain(10)),
    ),
    keys=("trans_id",),
    staging_table="stg_transactions",
    target_table="fact_transactions",
    insert_only=True,
)
TERMINALS = Feed(
    kind="terminals",
    extension="xlsx",
    fields=(
        Field("terminal_id", "terminal_id", TextDomain(10)),
        Field("terminal_type", "terminal_type", TextDomain(20)),
        Field("terminal_city", "terminal_city", TextDomain(100)),
        Field("terminal_address", "terminal_address", TextDomain(255)),
    ),
    keys=("terminal_id",),
    staging_table="stg_terminals",
    target_table="dim_terminals",
    insert_only=False,
)
BLACKLIST = Feed(
    kind="passport_blacklist",
    extension="xlsx",
    fields=(
        Field("passport", "passport_num", TextDomain(20)),
        Field("entry_date", "entry_dt", DateDomain(), heading="date"),
    ),
    keys=("passport_num", "entry_dt"),
    staging_table="stg_passport_blacklist",
    target_table="fact_blacklist",
    insert_only=True,
)
FEEDS = (TRANSACTIONS, TERMINALS, BLACKLIST)


def build_feeds_with_formats(
    time_patterns: Sequence[str] = (), date_patterns: Sequence[str] = ()
) -> list[Feed]:
    """Return the feeds with extra timestamp and date formats. Blacklist dates also accept `time_patterns`."""
    all_patterns = (*date_patterns, *time_patterns)
    return [
        feed.reading(TimestampDomain, patterns=tuple(time_patterns)).reading(
            DateDomain, patterns=all_patterns
        )
        for feed in FEEDS
    ]
