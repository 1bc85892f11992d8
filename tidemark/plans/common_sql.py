"""Shared expressions and subqueries for the DuckDB reference queries."""

from tidemark.plans import defaults

NOW = f"TIMESTAMPTZ '{defaults.NOW.isoformat()}'"
NEWEST_FIRST = "ORDER BY queried_at DESC, id DESC"
DAY = "(date_trunc('day', queried_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"
WEEK = "(date_trunc('week', queried_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"
DATE = "(queried_at AT TIME ZONE 'UTC')::DATE"
BUCKETS = f"{DAY} AS day_bucket, {WEEK} AS week_bucket"


def newest(keys: str, relation: str = "balances") -> str:
    """Build a subquery that selects the latest row of ``relation`` per ``keys``."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} {NEWEST_FIRST}) = 1)"


def closes(bucket: str, series_keys: str = "wallet, symbol") -> str:
    """Build a subquery that selects the latest snapshot per series and ``bucket``."""
    return newest(
        f"{series_keys}, bucket", f"(SELECT *, {bucket} AS bucket FROM balances)"
    )


def with_bucket_age(relation: str) -> str:
    """Add an ``age`` column that ranks each wallet's buckets, with 1 as the latest."""
    age = "dense_rank() OVER (PARTITION BY wallet ORDER BY bucket DESC)"
    return f"(SELECT *, {age} AS age FROM {relation})"


def days(start: str, end: str) -> str:
    """Build an expression for the number of whole days between two buckets."""
    return f"((epoch({end}) - epoch({start})) / 86400)::INT"


def double(amount: str) -> str:
    """Build an expression that casts an amount to the nearest double."""
    return f"({amount})::VARCHAR::DOUBLE"


def to_base_units(amount: str) -> str:
    """Build an expression that converts an amount to integer units of 1e-18."""
    return f"replace(({amount})::VARCHAR, '.', '')::HUGEINT"


def percent(current: str, previous: str) -> str:
    """Build an expression for the percentage change, or 0 if ``previous`` is 0."""
    return f"coalesce({double(f'{current} - {previous}')} / nullif({double(previous)}, 0) * 100, 0)"


def apy(ratio: str, elapsed_days: str) -> str:
    """Build an expression that annualizes a growth ratio as a percentage (0 if undefined)."""
    value = f"(pow({ratio}, 365 / {elapsed_days}) - 1) * 100"
    is_defined = f"{ratio} > 5e-17 AND {elapsed_days} > 0 AND isfinite({value})"
    return f"CASE WHEN {is_defined} THEN {value} ELSE 0 END"


def ratio(current: str, previous: str) -> str:
    """Build an expression for ``current / previous``, or null if ``previous`` is 0."""
    return f"({double(current)} / nullif({double(previous)}, 0))"


def is_significant_move(current: str, previous: str) -> str:
    """Build a predicate that checks whether a nonzero balance changed by strictly more than 10%."""
    change = to_base_units(f"{current} - {previous}")
    return f"({previous} <> 0 AND abs({change}) > abs({to_base_units(previous)}) // 10)"


def canonical(address: str) -> str:
    """Build an expression for the canonical form of an address, or null if it is invalid."""
    is_valid = f"regexp_full_match({address}, '(0[xX])?[0-9a-fA-F]{{40}}')"
    return f"CASE WHEN {is_valid} THEN '0x' || lower(right({address}, 40)) END"


SCALED_TEXT = r"""
CASE WHEN regexp_full_match(raw_balance, '[0-9]+') AND decimals BETWEEN 0 AND 255 THEN
    regexp_replace(regexp_replace(
        left(repeat('0', decimals + 1) || raw_balance, length(raw_balance) + 1) || '.'
            || right(repeat('0', decimals) || raw_balance, decimals),
        '^0+([0-9])', '\1'), '\.?0*$', '')
END"""
SCALED_AMOUNT = f"TRY_CAST({SCALED_TEXT} AS DECIMAL(37, 18))"

TOKEN_CLOSES = f"""(
    SELECT wallet, token_address, bucket AS day, balance FROM {closes(DAY, "wallet, token_address")}
)"""
DAILY_BALANCE_CHANGES = f"""(
    SELECT *, lag(balance) OVER series AS previous, {days("lag(day) OVER series", "day")} AS gap
    FROM {TOKEN_CLOSES}
    WINDOW series AS (PARTITION BY wallet, token_address ORDER BY day)
    QUALIFY previous IS NOT NULL
)"""
HOLDINGS = newest("wallet, token_address")

WALLET_ENTRIES = f"""(
    SELECT entry_id AS wallet_entry_id, {canonical("wallet")} AS wallet
    FROM watch_wallets WHERE {canonical("wallet")} IS NOT NULL
)"""
TOKEN_ENTRIES = f"""(
    SELECT entry_id AS token_entry_id, {canonical("address")} AS token_address, label,
        fallback_decimals
    FROM watch_tokens
    WHERE token_address IS NOT NULL AND length(label) BETWEEN 1 AND 100
        AND fallback_decimals BETWEEN 0 AND 255
)"""
TARGETS = (
    f"(SELECT DISTINCT wallet, token_address FROM {WALLET_ENTRIES}, {TOKEN_ENTRIES})"
)
IS_URL = r"regexp_full_match(url, '[A-Za-z]+://[^ \t\n\v\f\r]+')"
VALID_ENDPOINTS = f"(SELECT DISTINCT url AS endpoint FROM rpc_endpoints WHERE {IS_URL})"

DECODED_CALLS = """(
    WITH worded AS (
        SELECT DISTINCT *, CASE WHEN error IS NULL
            AND regexp_full_match(result_hex, '0x([0-9a-fA-F]{64})+') THEN result_hex[3:]
        END AS words
        FROM rpc_calls
    ), pointed AS (
        SELECT *, TRY_CAST('0x' || words[:64] AS INT)::BIGINT AS first_word,
            TRY_CAST('0x' || substr(words, 2 * first_word + 1, 64) AS INT)::BIGINT AS size
        FROM worded
    ), decoded AS (
        SELECT *,
            CASE WHEN method = 'balanceOf' AND words IS NOT NULL THEN list_reduce(
                [bit::BIGNUM FOR bit IN string_split(unhex(words[:64])::BIT::VARCHAR, '')],
                lambda number, bit: number + number + bit
            )::VARCHAR END AS raw_balance,
            CASE WHEN method = 'decimals' AND first_word <= 255 THEN first_word::SMALLINT
            END AS decimals,
            CASE WHEN method = 'symbol' AND 2 * (first_word + 32 + size) <= length(words)
                THEN TRY(decode(unhex(substr(words, 2 * first_word + 65, 2 * size))))
            END AS symbol
        FROM pointed
    )
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'error'
        WHEN coalesce(raw_balance, decimals::VARCHAR, symbol) IS NOT NULL THEN 'ok'
        ELSE 'malformed'
    END AS status
    FROM decoded
)"""

INCOMING_SNAPSHOTS = """(
    WITH elements AS (
        SELECT batch_id, received_at, generate_subscripts(snapshots, 1)::INT AS ordinal,
            unnest(snapshots, recursive := true)
        FROM (SELECT DISTINCT * FROM snapshot_batches)
    )
    SELECT * REPLACE (lower(wallet) AS wallet) FROM elements
    QUALIFY bool_and(
        queried_at IS NOT NULL AND wallet IS NOT NULL AND token_address IS NOT NULL
        AND symbol IS NOT NULL AND decimals IS NOT NULL AND raw_balance IS NOT NULL
        AND balance IS NOT NULL
    ) OVER (PARTITION BY batch_id)
)"""


def latest_merged_snapshots(bucket: str = "NULL") -> str:
    """Build a subquery for the latest stored or incoming snapshot per wallet, symbol and bucket."""
    return f"""(
        SELECT *, {bucket} AS bucket FROM (
            SELECT *, false AS incoming FROM balances
            UNION ALL BY NAME SELECT *, true AS incoming, batch_id AS id FROM {INCOMING_SNAPSHOTS}
        )
        QUALIFY row_number() OVER (
            PARTITION BY wallet, symbol, bucket
            ORDER BY queried_at DESC, incoming DESC, id DESC, ordinal DESC
        ) = 1
    )"""
