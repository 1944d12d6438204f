"""Schema contracts that downstream consumers of the bank's curated tables rely on."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwright.functions.values import ValueType
from feedwright.operators.deliveries import Deliveries
from feedwright.operators.mainframe import read_feed
from feedwright.plans import loading
from feedwright.schemas import PARTITION_COLUMNS
from feedwright.site import Site
from feedwright.sources.copybook import Layout
from feedwright.sources.tables import create_empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A curated table whose schema contract, ``columns``, is enforced even if a definition drops or changes a column.

    Positions, delimiters and date formats still come from the definitions.
    """

    table_name: str
    columns: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.columns.split(", "))

    def rows(self, deliveries: Deliveries) -> DataFrame:
        """Return the rows that a load would write, read directly from the current deliveries."""
        return deliveries.loaded_rows(self.table_name, self.types)

    def refresh(self, site: Site) -> DataFrame:
        """Load the current deliveries and return the stored rows."""
        return self.agreed(
            loading.refresh_table(site, self.table_name, self.types), *PARTITION_COLUMNS
        )

    def replay(self, site: Site, incremental: bool) -> DataFrame:
        """Replay all deliveries sequentially and return the stored rows."""
        stored_df = loading.replay_deliveries(
            site, self.table_name, incremental, self.types
        )
        return self.agreed(stored_df, *PARTITION_COLUMNS)

    def agreed(self, stored_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the contract columns, filling missing ones with typed nulls, followed by ``extra_columns``."""
        columns = (
            (
                name
                if name in stored_df.columns
                else f"CAST(NULL AS {ValueType.declared(type_name).sql_type}) AS {name}"
            )
            for name, type_name in self.types.items()
        )
        return stored_df.selectExpr(*columns, *extra_columns)


@dataclass(frozen=True)
class HostFeed:
    """A mainframe feed. Its layout comes from the definitions; ``columns`` only sets the schema of an empty result."""

    name: str
    columns: str

    def rows(self, site: Site) -> DataFrame:
        """Read and decode records directly from the source files."""
        return self.read(
            site, lambda layout: read_feed(site.mainframe, self.name, layout)
        )

    def read(self, site: Site, reader: Callable[[Layout], DataFrame]) -> DataFrame:
        """Call ``reader`` with the feed's layout. Without a copybook, log an error and return an empty DataFrame."""
        if self.name in site.copybooks:
            return reader(Layout.from_copybook(site.copybooks[self.name]))
        log.error(
            "The definitions have no copybook for %s, so none of its files can be read.",
            self.name,
        )
        return create_empty_dataframe(
            site.spark, f"file_id BIGINT, record_offset BIGINT, {self.columns}"
        )


DEPOSIT_TXN = Feed(
    "DEPOSIT_TXN",
    "txn_id BIGINT, account_no STRING, posted_on TIMESTAMP, seq_no INT, txn_code STRING, amount DOUBLE, "
    "balance_after DOUBLE, channel STRING, memo STRING",
)
CARD_TXN = Feed(
    "CARD_TXN",
    "auth_id BIGINT, card_ref STRING, approved_at TIMESTAMP, merchant STRING, amount DECIMAL(12,2), "
    "currency STRING, settled_on DATE",
)
CUSTOMER_MASTER = Feed(
    "CUSTOMER_MASTER",
    "customer_no BIGINT, full_name STRING, birth_date TIMESTAMP, street STRING, town STRING, segment STRING, "
    "income DOUBLE",
)
ACCOUNT_LINK = Feed(
    "ACCOUNT_LINK",
    "customer_no BIGINT, account_no STRING, holder_role STRING, linked_on DATE",
)
CARD_MASTER = Feed(
    "CARD_MASTER",
    "card_ref STRING, customer_no BIGINT, credit_limit DOUBLE, issued_on TIMESTAMP, card_state STRING, "
    "name_on_card STRING",
)
CARD_BRIEF = Feed("CARD_BRIEF", "card_ref STRING, holder_no STRING, whole_limit INT")
LOAN_SCHEDULE = Feed(
    "LOAN_SCHEDULE",
    "loan_no STRING, borrower STRING, signed_on TIMESTAMP, due_on TIMESTAMP, instalment_no INT, amount_due DOUBLE, "
    "loan_state STRING",
)
TRANSFER_ADVICE = Feed(
    "TRANSFER_ADVICE",
    "advice_id BIGINT, from_account STRING, to_account STRING, sent_on TIMESTAMP, amount DOUBLE, remark STRING",
)
CREDIT_HISTORY = Feed(
    "CREDIT_HISTORY", "customer_no BIGINT, arrears_1 INT, defaulted INT"
)
HOST_ACCOUNT = HostFeed(
    "HOST_ACCOUNT",
    "branch_id BIGINT, acct_no BIGINT, product_cd STRING, holder_name STRING, ledger_bal DECIMAL(13,2), "
    "int_rate DECIMAL(5,4), od_limit DECIMAL(10,2), days_idle BIGINT, open_date BIGINT, host_seq BIGINT",
)
HOST_BILLING = HostFeed(
    "HOST_BILLING",
    "card_ref STRING, filler2 STRING, cycle_text STRING, cycle_year BIGINT, cycle_month BIGINT, due_amt DECIMAL(9,2), "
    "due_amt1 DECIMAL(9,2), due_amt2 DECIMAL(9,2), points BIGINT, late_fee DECIMAL(5,2), filler10 STRING",
)
