"""Organisation-specific report settings: default values and settings file parsing."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any, Literal, NamedTuple

AS_OF = date(2025, 5, 1)
PLATFORMS = ("twitter", "instagram", "facebook", "linkedin")
STAGES = ("APPLIED", "FUNDED")
# Field separator for each delimited file format.
SEPARATORS = {"csv": ",", "tsv": "\t", "dat": "\t"}
# Fuzzy match scorer: edit distance, or weighted ratios that tolerate reordered and partial words.
Scorer = Literal["edits", "weighted"]


@dataclass(frozen=True)
class ManualFigures:
    """Headline figures supplied by the programme office rather than computed from data."""

    total_events: int = 1069
    school_engagements: int = 501
    unique_schools: int = 228
    confirmed_volunteers: int = 1008
    editorial_articles: int = 2172


# Maps misspelt or overly specific media types to their canonical values.
MEDIUM_RECODES = {
    "Newspaper": "Print",
    "Magazine": "Print",
    "Broadcat": "Broadcast",
    "Pdf": "Online",
    "Onine": "Online",
    "Online ": "Online",
    "Newletter": "Newsletter",
}


@dataclass(frozen=True)
class MediaSettings:
    """Reporting period (inclusive) and category values for the press reports."""

    start: datetime = datetime(2021, 1, 1)
    end: datetime = datetime(2024, 1, 31)
    recodes: Mapping[str, str] = field(default_factory=MEDIUM_RECODES.copy)
    regions: tuple[str, ...] = (
        "International",
        "Local",
        "National",
        "Regional",
        "Unknown",
    )
    untagged: str = "Unknown"


@dataclass(frozen=True)
class Scheme:
    """A grant fund, with its workbook sheet and the strand it is aggregated into."""

    sheet: str
    strand: str

    @property
    def key(self) -> str:
        """The sheet name in snake case without its year, for use as a directory or column name."""
        return re.sub(r" \d{4}$", "", self.sheet.rstrip()).lower().replace(" ", "_")


@dataclass(frozen=True)
class GrantSettings:
    """Grant workbook settings: sheets, themes that need special handling, and aggregation rules."""

    schemes: tuple[Scheme, ...] = (
        Scheme("Ember 2024", "project"),
        Scheme("Bridge Project 2024", "project"),
        Scheme("Lantern 2024", "project"),
        Scheme("Bridge Revenue 2024", "revenue"),
        Scheme("Harvest 2024", "revenue"),
        Scheme("Civic Pillars 2024", "revenue"),
    )
    # Themes whose metrics are ward names.
    ward_themes: tuple[str, ...] = (
        "WARDS - APPLICANT BASED",
        "WARDS - FUNDED",
        "WARDS - RECEIVING ACTIVITY",
    )
    activity_theme: str = "WARDS - RECEIVING ACTIVITY"
    # Personal characteristics, which are only published as strand-level aggregates.
    diversity_themes: tuple[str, ...] = (
        "AGE",
        "DISABILITY",
        "SEX",
        "GENDER REGISTERED AT BIRTH",
        "ETHNIC ORIGIN",
        "SEXUAL ORIENTATION",
        "RELIGIOUS BELIEF",
        "CARER",
    )
    min_ward_score: float = 90
    ward_scorer: Scorer = "edits"
    # Whether to deduplicate wards that a sheet lists more than once, keeping the first row.
    one_row_per_ward: bool = False
    # Metrics, such as a manually entered "Total", that keep their row but are excluded from the theme total.
    exclude_from_total: tuple[str, ...] = ()
    # If set, strand summaries include only the labels of the scheme with this key.
    summary_labels_from: str | None = None
    # Which of a diversity group's applied and funded counts must be non-zero for it to be shown.
    nonzero_counts: Literal["both", "either", "none"] = "both"
    # Allowlist of groups to show for each diversity theme.
    diversity_labels: Mapping[str, Sequence[str]] | None = None

    @property
    def sheets(self) -> list[str]:
        return [scheme.sheet for scheme in self.schemes]

    @property
    def strands(self) -> dict[str, list[str]]:
        """Scheme keys grouped by strand, in workbook order."""
        keys_by_strand: dict[str, list[str]] = {}
        for scheme in self.schemes:
            keys_by_strand.setdefault(scheme.strand, []).append(scheme.key)
        return keys_by_strand

    @property
    def staged_diversity_themes(self) -> list[str]:
        return [
            f"{theme} - {stage}" for theme in self.diversity_themes for stage in STAGES
        ]

    @property
    def special_themes(self) -> list[str]:
        """Themes excluded from a scheme's standard tables."""
        return [*self.ward_themes, *self.staged_diversity_themes]


@dataclass(frozen=True)
class LogWardSettings:
    """Fuzzy matching of ward names in the activity log. Matches scoring below ``min_score`` contribute no pupils."""

    min_score: float = 0
    scorer: Scorer = "edits"


@dataclass(frozen=True)
class TriggerSettings:
    """Structured Streaming trigger settings.

    If ``every`` is an interval such as "5 minutes", the stream runs until stopped and reads up to ``files_per_trigger``
    files per trigger. Otherwise, it processes the backlog in about ``catch_up_batches`` micro-batches and terminates.
    """

    every: str | None = None
    files_per_trigger: int = 10_000
    catch_up_batches: int = 3

    @property
    def trigger(self) -> dict[str, Any]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


@dataclass(frozen=True)
class PathTemplate:
    """A file path template, such as ``extracts/{month}/**/tickets*.{format}``.

    ``{name}`` is a placeholder within one path segment. ``parts`` constrains it with a regular expression or a list of
    allowed values; ``{format}`` defaults to the keys of ``SEPARATORS``. ``*`` matches any text within a segment and
    ``**/`` any number of directories, but neither matches hidden names (those starting with "." or "_").
    """

    form: str
    parts: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    ignore_case: bool = False

    @property
    def rules(self) -> dict[str, str | Sequence[str]]:
        return {"format": tuple(SEPARATORS), **self.parts}


@dataclass(frozen=True)
class Feed:
    """A delimited file source, defined by its ``paths`` and column mappings.

    ``columns`` is a DDL schema, defaulting to that of the input table named ``kind``. ``headers`` lists the accepted
    header names for each column, defaulting to the column name. Columns missing from the files are populated from a
    path placeholder (``from_path``), from ``file_id``, ``programme_id``, ``file_path`` or ``modified_at``
    (``from_delivery``), or from ``constants``. If such a column also has ``headers``, the file's field takes precedence.

    ``separator`` is inferred from the path's format unless set. Integers must be plain digits and dates yyyy-MM-dd,
    unless ``lenient`` is set, which accepts any value Spark can cast.
    """

    kind: str
    paths: tuple[PathTemplate, ...] = ()
    columns: str | None = None
    headers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    from_path: Mapping[str, str] = field(default_factory=dict)
    from_delivery: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, Any] = field(default_factory=dict)
    separator: str | None = None
    lenient: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.kind) or self.separator not in (
            None,
            ",",
            ";",
            "|",
            "\t",
        ):
            raise ValueError(
                f"A feed needs a plain name and a comma, semicolon, bar or tab as separator: {self}"
            )
        if any(isinstance(names, str) for names in self.headers.values()):
            raise ValueError(
                f"Give the headers of each column as a list: {self.headers}"
            )

    @property
    def filled(self) -> set[str]:
        return {*self.from_path, *self.from_delivery, *self.constants}

    def headers_of(self, column: str) -> list[str]:
        """Return the accepted header names for ``column``."""
        default_headers = [] if column in self.filled else [column]
        return list(self.headers.get(column, default_headers))


class Cell(NamedTuple):
    """A reference to a cell in a sheet's theme tables."""

    theme: str
    metric: str


class Term(NamedTuple):
    """A metric summed into a KPI, with the aliases that schemes have used for it."""

    kpi: str
    theme: str
    metric: str
    aliases: tuple[str, ...] = ()


class Panel(NamedTuple):
    """A figure on a programme's page, with its display suffix."""

    panel: str
    suffix: str = ""


MANUAL_FIGURES = ManualFigures()
MEDIA = MediaSettings()
GRANTS = GrantSettings()
LOG_WARDS = LogWardSettings()
CATCH_UP_TRIGGER = TriggerSettings()


def _build_extract_feed(kind: str, columns: str, **headers: str) -> Feed:
    return Feed(
        kind,
        (
            PathTemplate(
                f"extracts/{{month}}/{{batch}}/{kind}.{{format}}",
                {"month": "[0-9]{4}-(?:0[1-9]|1[0-2])"},
            ),
        ),
        f"{columns}, programme_id bigint, month string, batch string, loaded_at timestamp_ntz",
        headers={column: [header] for column, header in headers.items()},
        from_path={"month": "month", "batch": "batch"},
        from_delivery={"programme_id": "programme_id", "loaded_at": "modified_at"},
    )


EXTRACTS = (
    _build_extract_feed(
        "tickets_by_ward",
        "ward_code string, order_count bigint, ticket_count bigint",
        order_count="orders",
        ticket_count="tickets",
    ),
    _build_extract_feed(
        "events_by_date",
        "event_date date, event_count bigint, attendances bigint",
        event_date="date",
        event_count="events",
    ),
)


def _record_reader(
    kind: Callable[..., Any], **field_parsers: Callable[[Any], Any]
) -> Callable[[Mapping[str, Any]], Any]:
    """Return a parser that builds ``kind`` from a JSON object, applying ``field_parsers`` to the matching fields."""

    def parse_record(record: Mapping[str, Any]) -> Any:
        return kind(
            **{
                name: field_parsers[name](value) if name in field_parsers else value
                for name, value in record.items()
            }
        )

    return parse_record


def _list_reader(
    parse_item: Callable[[Any], Any],
) -> Callable[[list | str], tuple | str]:
    """Return a parser for a list of records. A string is a path to a table of records and is returned unchanged."""
    return lambda items: (
        items if isinstance(items, str) else tuple(map(parse_item, items))
    )


def _parse_path_template(declared: str | Mapping[str, Any]) -> PathTemplate:
    return (
        PathTemplate(declared)
        if isinstance(declared, str)
        else PathTemplate(**declared)
    )


def parse_settings(raw_settings: Mapping[str, Any]) -> dict[str, Any]:
    """Convert the contents of a JSON settings file into job keyword arguments."""
    list_parsers = dict.fromkeys(
        ["ward_themes", "diversity_themes", "exclude_from_total"], tuple
    )
    date_parsers = dict.fromkeys(
        ["as_of", "lapsed_before", "refresh_from", "train_before"], date.fromisoformat
    )
    parse = _record_reader(
        dict,
        hand_set=_record_reader(ManualFigures),
        media=_record_reader(
            MediaSettings,
            start=datetime.fromisoformat,
            end=datetime.fromisoformat,
            regions=tuple,
        ),
        grants=_record_reader(
            GrantSettings, schemes=_list_reader(_record_reader(Scheme)), **list_parsers
        ),
        log_wards=_record_reader(LogWardSettings),
        pace=_record_reader(TriggerSettings),
        definitions=_list_reader(_record_reader(Term, aliases=tuple)),
        requests=_list_reader(_record_reader(Cell)),
        panels=_list_reader(_record_reader(Panel)),
        ticket_paths=_parse_path_template,
        **dict.fromkeys(
            ["extracts", "csv_feeds"],
            _list_reader(
                _record_reader(Feed, paths=_list_reader(_parse_path_template))
            ),
        ),
        **date_parsers,
    )
    return parse(raw_settings)
