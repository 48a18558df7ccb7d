"""The bank's master data: clients, accounts and cards."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudloom.functions.banking import full_name
from fraudloom.operators.quality import find_primary_key_violations
from fraudloom.operators.skew import join_dimension
from fraudloom.schemas import PRIMARY_KEYS

DEFAULT_NAMESPACE = "bank"
MASTER_TABLES = ("cards", "accounts", "clients")


class MasterDataIntegrityError(ValueError):
    """A master table has a null or duplicate primary key. Duplicates would fan out the owner's report rows."""


@dataclass(frozen=True)
class MasterData:
    """The three master tables, loaded from any source, including JDBC."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    @classmethod
    def from_namespace(
        cls, spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
    ) -> "MasterData":
        """Read `cards`, `accounts` and `clients` from a namespace of the session's catalog."""
        return cls(*(spark.table(f"{namespace}.{name}") for name in MASTER_TABLES))

    def require_keys(self) -> None:
        """Raise `MasterDataIntegrityError` if any of the tables has a null or duplicate primary key."""
        key_dfs = (
            getattr(self, name).select(lit(name), *PRIMARY_KEYS[f"bank_{name}"])
            for name in MASTER_TABLES
        )
        violations_df = find_primary_key_violations(
            reduce(DataFrame.union, key_dfs).toDF("table", "key"),
            ["key"],
            within=["table"],
        )
        if violation := violations_df.first():
            raise MasterDataIntegrityError(
                f"{violation.row_count} rows of {violation.table} have the problem {violation.problem}"
            )

    def owners(self) -> DataFrame:
        """Return one row per card with its account and client details. Cards missing either are dropped."""
        accounts_df = self.accounts.withColumnsRenamed(
            {"valid_to": "account_valid_to", "client": "client_id"}
        )
        client_accounts_df = join_dimension(
            accounts_df, self.clients, "client_id", "inner", spread_by="account_num"
        )
        return join_dimension(
            self.cards, client_accounts_df, "account_num", "inner", spread_by="card_num"
        ).select(
            "card_num",
            "account_num",
            "account_valid_to",
            "client_id",
            full_name().alias("fio"),
            "passport_num",
            "passport_valid_to",
            "phone",
        )

    def card_links(self) -> DataFrame:
        """Return one row per card with the referential integrity flags `has_account` and `has_client`."""
        clients_df = self.clients.select(
            col("client_id").alias("client"), lit(True).alias("has_client")
        )
        accounts_df = join_dimension(
            self.accounts, clients_df, "client", spread_by="account_num"
        )
        joined_df = join_dimension(
            self.cards,
            accounts_df.withColumn("has_account", lit(True)),
            "account_num",
            spread_by="card_num",
        )
        return joined_df.select("card_num", "has_account", "has_client").fillna(False)
