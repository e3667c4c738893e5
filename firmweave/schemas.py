"""Column names and schemas for all input and output tables.

A *client* is a customer of the bank and an *entry* is a company in the registry. ICE is the
common company id, ``rc_and_ct`` a trade-register number followed by its court code, ``sigle``
an acronym and ``raison_sociale`` (``rs``) the company name.
"""

CLIENT_ID = "numero_personne_host"
ENTRY_ID = "bilid"
PAIR = [CLIENT_ID, ENTRY_ID]

CLIENT = "client"
REGISTRY = "registry"
SIDE_IDS = {CLIENT: CLIENT_ID, REGISTRY: ENTRY_ID}
RECORD = ["side", "record_id"]

NAME = "raison_sociale"
PREPARED_VALUES = [NAME, "sigle", "rc_and_ct", "ice"]
KEY = ["key_type", "key_value"]
SEARCH = ["search_type", "search_text"]
FEED_LINE = ["file_name", "line_no"]

DIRECTORY_FIELDS = [
    "legal_form_and_capital",
    "activity",
    "identifiant_fiscal",
    "creation_date",
    "status",
    "address",
]

COPIED_FIELDS = [
    f"{field}_{side}" for field in ("rc_and_ct", "sigle", "ice") for side in SIDE_IDS
]
COPIED_NAMES = [f"rs_{side}" for side in SIDE_IDS]
MATCH_COLUMNS = [
    *PAIR,
    "score",
    "jaccard_dist",
    *COPIED_FIELDS,
    *COPIED_NAMES,
    "match_time",
]


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


PAIR_IDS = f"{CLIENT_ID} bigint, {ENTRY_ID} bigint"

RAW_CLIENTS = (
    f"{CLIENT_ID} bigint, raisoc1_nom string, raisoc2_prenom string, sigle string, "
    "no_rgcom string, centr_imm string, record_time timestamp, categ string"
)
RAW_REGISTRY = (
    f"{ENTRY_ID} bigint, denomination string, sigle string, rc string, tribunal string, "
    "ice string, date_technique timestamp"
)
CLIENT_IDENTIFIERS = (
    f"{CLIENT_ID} bigint, code_type_identifiant string, valeur_identifiant string"
)
CITIES = "ville string, code_ville string"
STOP_WORDS = "word string"
REGISTRY_FEED = "file_name string, line_no int, received_at timestamp, line_text string"
DIRECTORY_PAGES = (
    "page_id bigint, search_type string, search_text string, fetched_at timestamp, "
    "http_status int, html string"
)
DIRECTORY_RESPONSES = (
    "response_id bigint, request_type string, request_q string, delay_ms int, http_status int, "
    "charset string, body string"
)
MATCH_HISTORY = (
    f"{PAIR_IDS}, score double, jaccard_dist double, "
    f"{_string_columns_ddl(*COPIED_FIELDS, *COPIED_NAMES)}, match_time timestamp"
)
MATCH_TRACE = f"{PAIR_IDS}, attempts_count int, similarity_score double, last_attempt_date timestamp"
PAIR_REVIEWS = f"review_id bigint, {PAIR_IDS}, is_match boolean, reviewed_at timestamp"

PREPARED_CLIENTS = f"{CLIENT_ID} bigint, {_string_columns_ddl(*PREPARED_VALUES)}"
PREPARED_REGISTRY = f"{ENTRY_ID} bigint, {_string_columns_ddl(*PREPARED_VALUES)}"
ENRICHED_CLIENTS = f"{PREPARED_CLIENTS}, {_string_columns_ddl(*DIRECTORY_FIELDS)}"
STAGED_MATCHES = f"{MATCH_HISTORY}, stage string"

# Maps alternative column names used by source systems to their canonical names.
SOURCE_COLUMN_NAMES = {"time": "record_time"}

INPUT_TABLES = {
    "raw_clients": RAW_CLIENTS,
    "raw_registry": RAW_REGISTRY,
    "client_identifiers": CLIENT_IDENTIFIERS,
    "cities": CITIES,
    "stop_words": STOP_WORDS,
    "registry_feed": REGISTRY_FEED,
    "directory_pages": DIRECTORY_PAGES,
    "directory_responses": DIRECTORY_RESPONSES,
    "match_history": MATCH_HISTORY,
    "match_trace": MATCH_TRACE,
    "pair_reviews": PAIR_REVIEWS,
}
