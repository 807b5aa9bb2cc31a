"""The flat study tables built from pings and from the partner's search log.

Each builder takes an already scanned DataFrame, so it works on one submission day
or on all days; the daily jobs in :mod:`pingsmith.plans.daily` choose the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.functions import columns as C
from pingsmith.functions.spec import Field, TableSpec, project
from pingsmith.sources.tables import with_key

B = T.BooleanType()
L = T.LongType()
S = T.StringType()

# Study constants: the partner add-on's ID, the application, and the study names in payload.test.
ADDON_ID = "testpilot@partner.example"
APPLICATION = "Firefox"
ENROLMENT_TEST = "@testpilot-addon"
CONTAINERS_TEST = "@testpilot-containers"

ENROLMENT_DOC_TYPE = "testpilot"
EVENT_DOC_TYPE = "testpilottest"

ADDONS = "environment/addons/activeAddons"


def _environment_fields(addon_id: str) -> list[Field]:
    return [
        Field("geo", "meta/geoCountry"),
        Field("locale", "environment/settings/locale"),
        Field("channel", "meta/normalizedChannel"),
        Field("os", "meta/os"),
        Field("telemetry_enabled", "environment/settings/telemetryEnabled", B),
        Field("has_addon", ADDONS, B, lambda m: C.map_has_key(m, addon_id)),
        Field("addon_version", ADDONS, S, lambda m: C.map_entry_field(m, addon_id, "version")),
    ]


def enrolment_spec(addon_id: str = ADDON_ID, test: str = ENROLMENT_TEST) -> TableSpec:
    """Enrolment pings of the study whose first event's object is the add-on: 12 columns."""
    env = _environment_fields(addon_id)
    return TableSpec(
        fields=[
            Field("client_id", "clientId"),
            Field("creation_date", "creationDate"),
            env[0],
            env[1],
            env[2],
            env[3],
            env[4],
            env[5],
            env[6],
            Field("event", "payload/events", S, lambda a: C.array_first_field(a, "event")),
            Field("event_object", "payload/events", S, lambda a: C.array_first_field(a, "object")),
            Field("test", "payload/test"),
        ],
        where=lambda p: p("payload/test") == F.lit(test),
        post_filter=lambda out: out["event_object"] == F.lit(addon_id),
    )


def experiment_event_spec(addon_id: str = ADDON_ID, decrypt: bool = True) -> TableSpec:
    """Experiment-event pings of the add-on study with a non-NULL event.

    The partner session ID is decrypted once into ``partner_udid``; the partner
    client ID is derived from that column afterwards (see :func:`experiment_events`).
    Without ``decrypt`` the partner columns are NULL and no key is needed.
    """
    env = _environment_fields(addon_id)

    def partner(s):
        return C.aes_ecb_decrypt_text(s, F.col("aes_key"), F.col("aes_pad")) if decrypt else F.lit(None).cast("string")

    return TableSpec(
        fields=[
            Field("client_id", "clientId"),
            Field("enc_partner_udid", "payload/payload/partnerSession"),
            Field(
                "partner_udid",
                "payload/payload/partnerSession",
                S,
                partner,
            ),
            Field("session_id", "payload/payload/sessionId"),
            Field("subsession_id", "payload/payload/subsessionId"),
            Field("date", "meta/submissionDate"),
            Field("client_timestamp", "creationDate"),
            *env,
            Field("event", "payload/payload/event"),
            Field("content_search_engine", "payload/payload/contentSearch"),
            Field("test", "payload/test"),
        ],
        where=lambda p: p("payload/test") == F.lit(addon_id),
        post_filter=lambda out: out["event"].isNotNull(),
    )


CONTAINER_FIELDS = [
    ("uuid", S),
    ("userContextId", L),
    ("clickedContainerTabCount", L),
    ("eventSource", S),
    ("event", S),
    ("hiddenContainersCount", L),
    ("shownContainersCount", L),
    ("totalContainersCount", L),
    ("totalContainerTabsCount", L),
    ("totalNonContainerTabsCount", L),
]


def container_event_spec(test: str = CONTAINERS_TEST) -> TableSpec:
    """Container-study event pings, NULL events kept: ten payload fields and the study name."""
    return TableSpec(
        fields=[Field(n, f"payload/payload/{n}", t) for n, t in CONTAINER_FIELDS]
        + [Field("test", "payload/test")],
        where=lambda p: p("payload/test") == F.lit(test),
    )


ENROLMENT_COLUMNS = [f.name for f in enrolment_spec().fields]
EXPERIMENT_COLUMNS = [
    "client_id",
    "enc_partner_udid",
    "partner_udid",
    "partner_client_id",
    "session_id",
    "subsession_id",
    "date",
    "client_timestamp",
    "geo",
    "locale",
    "channel",
    "os",
    "telemetry_enabled",
    "has_addon",
    "addon_version",
    "event",
    "content_search_engine",
    "test",
]
CONTAINER_COLUMNS = [n for n, _ in CONTAINER_FIELDS] + ["test"]


def _keep(spec: TableSpec, day_column: str | None) -> tuple[TableSpec, list]:
    if day_column is None:
        return spec, []
    return (
        TableSpec(spec.fields, spec.where, spec.post_filter, keep=("submissionDate",)),
        [F.col("submissionDate").alias(day_column)],
    )


def enrolments(pings: DataFrame, addon_id: str = ADDON_ID, day_column: str | None = None) -> DataFrame:
    """The enrolment table from enrolment pings; ``day_column`` also carries the ping's submission day."""
    spec, extra = _keep(enrolment_spec(addon_id), day_column)
    out = project(pings, spec)
    return out.select(*ENROLMENT_COLUMNS, *extra)


def experiment_events(
    pings: DataFrame, key: DataFrame, addon_id: str = ADDON_ID, day_column: str | None = None
) -> DataFrame:
    """The experiment-event table, decrypting partner session IDs with the one-row ``key``."""
    spec, extra = _keep(experiment_event_spec(addon_id), day_column)
    decrypted = project(with_key(pings, key), spec)
    return decrypted.select(
        *[
            C.first_token(F.col("partner_udid")).alias(c) if c == "partner_client_id" else F.col(c)
            for c in EXPERIMENT_COLUMNS
        ],
        *extra,
    )


def experiment_events_plain(
    pings: DataFrame, addon_id: str = ADDON_ID, day_column: str | None = None
) -> DataFrame:
    """The experiment-event rows without decryption (partner columns NULL), for reports
    that never look at partner IDs and so need no key."""
    spec, extra = _keep(experiment_event_spec(addon_id, decrypt=False), day_column)
    return project(pings, spec).select(
        *[
            C.first_token(F.col("partner_udid")).alias(c) if c == "partner_client_id" else F.col(c)
            for c in EXPERIMENT_COLUMNS
        ],
        *extra,
    )


def container_events(pings: DataFrame, day_column: str | None = None) -> DataFrame:
    """The container-study event table."""
    spec, extra = _keep(container_event_spec(), day_column)
    return project(pings, spec).select(*CONTAINER_COLUMNS, *extra)


# Partner selection types that count as a search, and the ones for autocomplete and search-page landings.
SEARCH_SELECTIONS = ("query", "enter", "click")
AUTOCOMPLETE_SELECTION = "autocomplete"
SEARCH_PAGE_SELECTION = "query"


# The legacy table cut partner log IDs at the two-character text backslash-pipe.
LEGACY_PARTNER_ID_DELIMITER = "\\|"


def search_log_spec(flag_parser=C.truthy, compat: bool = False) -> TableSpec:
    """The 17-column typed search table; ``flag_parser`` types the two flag columns.

    ``compat`` cuts the partner ID at the legacy delimiter (backslash-pipe) instead of
    at the first pipe, reproducing the legacy table's IDs.
    """
    delimiter = LEGACY_PARTNER_ID_DELIMITER if compat else "|"
    return TableSpec(
        fields=[
            Field("partner_client_id", "udid", S, lambda c: C.first_token(c, delimiter)),
            Field("date", "start_time"),
            Field("is_search", "selection_type", B, lambda c: C.in_set(c, SEARCH_SELECTIONS)),
            Field("entry_point", "entry_point"),
            Field("num_results_shown", "final_result_list_backend_result_count", L, C.lenient_int),
            Field("were_browser_results_shown", "final_result_list_contains_history", B, flag_parser),
            Field("final_query_length", "selection_query_length", L, C.lenient_int),
            Field("landing_type", "selection_type"),
            Field("landing_rich_type", "selection_class"),
            Field("landed_on_inner_link", "selection_element", B, flag_parser),
            Field("landing_position", "selection_index", L, C.lenient_int),
            Field("autocompleted", "selection_type", B, lambda c: C.equals(c, AUTOCOMPLETE_SELECTION)),
            Field("navigated_to_search_page", "selection_type", B, lambda c: C.equals(c, SEARCH_PAGE_SELECTION)),
            Field("count", "total_signal_count", L, C.lenient_int),
            Field("selection_time", "selection_time", L, C.lenient_int),
            Field("final_result_list_show_time", "final_result_list_show_time", L, C.lenient_int),
            Field("selection_source", "selection_source"),
        ]
    )


def search_log_typed(log: DataFrame, compat: bool = False) -> DataFrame:
    """Type the whole partner log; flags are presence tests, so 'False' and '0' read as true."""
    return project(log, search_log_spec(C.truthy, compat))


def search_log_strict(log: DataFrame) -> DataFrame:
    """Type the whole partner log with real boolean parsing of the two flag columns."""
    return project(log, search_log_spec(C.strict_bool))
