"""Subqueries and expressions that the SQL statements beside the queries have in common.

They are written for DuckDB, over views named after the snapshot's tables. Times are UTC without a
zone, and amounts are 128-bit integers while they are being computed.
"""

from weirflow.schemas import BLOCKS, LONG, TEXT, TIME, TRANSACTIONS, WEI, Dataset

TRANSACTION_COLUMNS = ", ".join(f'"{name}"' for name in TRANSACTIONS.columns)
BLOCK_COLUMNS = ", ".join(f'"{name}"' for name in BLOCKS.columns)


def _in_utc(table: str, time: str) -> str:
    return f'(SELECT * REPLACE (make_timestamp(epoch_us("{time}")) AS "{time}") FROM {table})'


STORED_TRANSACTIONS = _in_utc("chain_transactions", "block_timestamp")
STORED_BLOCKS = _in_utc("chain_blocks", "timestamp")
RECORDS = _in_utc("topic_records", "broker_time")
DISTINCT_TRANSACTIONS = f"(SELECT DISTINCT * FROM {STORED_TRANSACTIONS})"
DISTINCT_BLOCKS = f"(SELECT DISTINCT * FROM {STORED_BLOCKS})"

FEE_EXPR = "(receipt_gas_used::HUGEINT * gas_price)"
NOT_FAILED_PREDICATE = "receipt_status IS DISTINCT FROM 0"
TRANSACTION_KIND_EXPR = """CASE WHEN to_address IS NULL THEN 'creation'
    WHEN input <> '0x' THEN 'call' ELSE 'transfer' END"""
PAYMENTS = f"""(
    SELECT * FROM {DISTINCT_TRANSACTIONS}
    WHERE value > 0 AND {NOT_FAILED_PREDICATE} AND to_address <> from_address)"""
LATEST_PER_HASH = """QUALIFY row_number() OVER (
    PARTITION BY hash ORDER BY broker_time DESC, partition_id DESC, record_offset DESC) = 1"""


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 0)"


def percentile(value: str, percent: int) -> str:
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


def _mean_in_ether(wei: str) -> str:
    return f"(sum({wei}::HUGEINT) // nullif(count({wei})::HUGEINT * 1000000000, 0))::DOUBLE / 1e9"


COST_METRICS = f"""count(*) AS tx_count,
    {_mean_in_ether(FEE_EXPR)} AS avg_fee_eth, {_mean_in_ether("value")} AS avg_value_eth"""
BLOCK_METRICS = """count(*) AS block_count, sum(transaction_count)::BIGINT AS tx_count,
    avg(transaction_count) AS avg_tx_per_block, avg(size) AS avg_size,
    sum(gas_used) / nullif(sum(gas_limit), 0) AS gas_utilization,
    max(difficulty) AS max_difficulty, avg(base_fee_per_gas) AS avg_base_fee"""

_CAST_RULES = {
    LONG: (r"[+-]?\d+", "try_cast({} AS BIGINT)"),
    WEI: (r"[+-]?\d+((\.\d+)?[eE][+-]?\d+)?", "try_cast({} AS DECIMAL(38, 0))"),
    TIME: (
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:\d\d)?",
        "make_timestamp(epoch_us(try_cast("
        r"regexp_replace({}, '^([^T ]+[T ][\d:.]+)( UTC)?$', '\1Z') AS TIMESTAMPTZ)))",
    ),
}


def _safe_cast(text: str, kind) -> str:
    if kind == TEXT:
        return text
    pattern, conversion = _CAST_RULES[kind]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {conversion.format(text)} END"


def is_valid(dataset: Dataset) -> str:
    return " AND ".join(f'"{name}" IS NOT NULL' for name in dataset.required)


def missing_columns(dataset: Dataset) -> str:
    names = (
        f"""CASE WHEN "{name}" IS NULL THEN '{name}' END""" for name in dataset.required
    )
    return f"concat_ws(',', {', '.join(names)})"


def export_lines(dataset: Dataset) -> str:
    return f"(FROM {dataset.name.removesuffix('s')}_export_lines WHERE file_name LIKE '%.csv')"


def parsed_lines(dataset: Dataset) -> str:
    """file_name, line_no, line and the typed columns for every line that is not blank."""
    columns = ", ".join(
        f'{_safe_cast(f"fields[{at}]", field.dataType)} AS "{field.name}"'
        for at, field in enumerate(dataset.schema, start=1)
    )
    return f"""(
    SELECT file_name, line_no, line, {columns}
    FROM (
        SELECT *, [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {export_lines(dataset)} WHERE trim(line, ' ') <> ''))"""


def valid_lines(dataset: Dataset) -> str:
    return f"(FROM {parsed_lines(dataset)} WHERE {is_valid(dataset)})"


def _json_field(name: str, kind) -> str:
    if kind in (TEXT, TIME):
        return _safe_cast(f"json_extract_string(body, '$.{name}')", kind)
    # The digits are taken from the text, because the JSON reader would pass them through a double.
    digits = rf"""regexp_extract(body, '"{name}"\s*:\s*([-+.\deE]+)', 1)"""
    is_number = f"json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {_safe_cast(digits, kind)} END"


def decoded_records(dataset: Dataset, records: str = RECORDS) -> str:
    """The records of a dataset's topic with the typed columns, and `body` if it is an object."""
    columns = ", ".join(
        f'{_json_field(f.name, f.dataType)} AS "{f.name}"' for f in dataset.schema
    )
    return f"""(
    SELECT *, {columns}
    FROM (
        SELECT *, CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS body
        FROM (SELECT *, try(decode(payload)) AS content FROM {records})
        WHERE topic = '{dataset.topic}'))"""


def valid_records(dataset: Dataset, records: str = RECORDS) -> str:
    return f"(FROM {decoded_records(dataset, records)} WHERE {is_valid(dataset)})"


def encode_records(rows: str, dataset: Dataset) -> str:
    """A statement that gives (topic, record_key, payload) for each of the rows."""
    forms = {TEXT: "to_json({})", TIME: """strftime({}, '"%Y-%m-%dT%H:%M:%S.%fZ"')"""}
    members = ", ".join(
        f"""'"{field.name}":' || """
        + forms.get(field.dataType, "{}").format(f'"{field.name}"')
        for field in dataset.schema
    )
    return f"""
SELECT '{dataset.topic}' AS topic, hash AS record_key,
    '{{' || concat_ws(',', {members}) || '}}' AS payload
FROM {rows}"""
