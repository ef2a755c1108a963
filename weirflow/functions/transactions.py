"""Column expressions for a transaction's fee, outcome, kind and call data."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    lower,
    octet_length,
    substring,
    when,
)

from weirflow.functions.amounts import to_decimal

# Transaction execution order; the hash only breaks ties between forks.
CHAIN_ORDER = ["block_timestamp", "block_number", "transaction_index", "hash"]

# Method selector for the ERC-20 transfer(address,uint256) function.
TOKEN_TRANSFER_SELECTOR = "0xa9059cbb"

KINDS = ("creation", "call", "transfer")
OUTCOMES = ("failed", "success", "unknown")

SELECTOR_LENGTH = 10
WORD_LENGTH = 64


def gas_cost(gas_price: Column | str) -> Column:
    """Return gas used times `gas_price` in wei, or null if either is null."""
    return to_decimal("receipt_gas_used") * to_decimal(gas_price)


def fee() -> Column:
    return gas_cost("gas_price")


def is_failed() -> Column:
    """Check whether the receipt reports a failure. Legacy receipts with no status return false."""
    return col("receipt_status").eqNullSafe(0)


def outcome() -> Column:
    status = col("receipt_status")
    return when(status == 0, "failed").when(status == 1, "success").otherwise("unknown")


def has_call_data() -> Column:
    return col("input").isNotNull() & (col("input") != "0x")


def kind() -> Column:
    """Classify a transaction as 'creation' (no recipient), 'call' (has call data) or 'transfer'."""
    creation = when(col("to_address").isNull(), "creation")
    return creation.when(has_call_data(), "call").otherwise("transfer")


def transfers_ether() -> Column:
    return (col("value") > 0) & ~is_failed()


def is_payment() -> Column:
    """Check whether the transaction transferred ether between two different addresses."""
    return transfers_ether() & (col("to_address") != col("from_address"))


def method_selector() -> Column:
    """Extract the lowercase method selector from the call data, or null if there is none."""
    prefix = substring("input", 1, SELECTOR_LENGTH)
    return when(prefix.rlike("^0x[0-9a-fA-F]{8}"), lower(prefix))


def calls_method(selector: str, num_args: int) -> Column:
    """Check whether the call data is `selector` plus at least `num_args` words, ignoring case."""
    num_digits = num_args * WORD_LENGTH
    prefix = substring("input", 1, SELECTOR_LENGTH + num_digits)
    return prefix.rlike(f"(?i)^{selector}[0-9a-f]{{{num_digits}}}")


def call_argument(index: int) -> Column:
    """Extract the call argument at the zero-based `index` as lowercase hex."""
    return lower(
        substring("input", SELECTOR_LENGTH + index * WORD_LENGTH + 1, WORD_LENGTH)
    )


def decode_address(word: Column) -> Column:
    return concat(lit("0x"), substring(word, -40, 40))


def word_as_amount(word: Column) -> Column:
    """Decode a 256-bit ABI word as an exact decimal, or null if it exceeds 38 digits."""
    high, low = (
        to_decimal(conv(substring(word, start, 16), 16, 10)) for start in (-32, -16)
    )
    return when(word < f"{10**38:0{WORD_LENGTH}x}", high * lit(Decimal(2**64)) + low)


def is_address(text: Column) -> Column:
    return text.rlike(r"^0x[0-9a-f]{40}\z")


def is_hex_bytes(text: Column) -> Column:
    return (octet_length(text) % 2 == 0) & text.rlike(r"^0x[0-9a-f]*+\z")
