"""Raw tables of one folder, with their declared schemas.

Every job reads its inputs through :class:`Tables`, so a job names tables, never paths,
and a cluster deployment only changes the base folder. Parquet column pruning and filter
pushdown apply because every read is a plain ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESPONSES_SCHEMA = "seq bigint, feed string, key string, status int, body string, received_at timestamp"
MESSAGES_SCHEMA = "seq bigint, email string, dataset string, body string, received_at timestamp"
TENANTS_SCHEMA = "tenant_id bigint, email string, participant_id string, provider_id string, created_at timestamp"
SIGNUPS_SCHEMA = "seq bigint, email string, participant_id string, submitted_at timestamp"
WATCH_REQUESTS_SCHEMA = "request_id bigint, email string, imo_list string, imei_list string, requested_at timestamp"
TRADE_FILES_SCHEMA = "path string, modified_at timestamp, content string"
EXCHANGE_CONFIGS_SCHEMA = "config_id bigint, fetched_at timestamp, body string"
ANCHORAGES_SCHEMA = "feature_id bigint, name string, geometry_type string, rings array<array<array<double>>>"

SCHEMAS = {
    "responses": RESPONSES_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "tenants": TENANTS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "watch_requests": WATCH_REQUESTS_SCHEMA,
    "trade_files": TRADE_FILES_SCHEMA,
    "exchange_configs": EXCHANGE_CONFIGS_SCHEMA,
    "anchorages": ANCHORAGES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the raw tables stored as ``<base_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

    @property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @property
    def messages(self) -> DataFrame:
        return self.read("messages")

    @property
    def tenants(self) -> DataFrame:
        return self.read("tenants")

    @property
    def signups(self) -> DataFrame:
        return self.read("signups")

    @property
    def watch_requests(self) -> DataFrame:
        return self.read("watch_requests")

    @property
    def trade_files(self) -> DataFrame:
        return self.read("trade_files")

    @property
    def exchange_configs(self) -> DataFrame:
        return self.read("exchange_configs")

    @property
    def anchorages(self) -> DataFrame:
        return self.read("anchorages")
