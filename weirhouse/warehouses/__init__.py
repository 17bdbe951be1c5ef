"""A common interface for SQL warehouses backed by JDBC, a Spark connector, or Parquet."""

from weirhouse.warehouses.base import Login, Warehouse
from weirhouse.warehouses.connector import ConnectorWarehouse
from weirhouse.warehouses.parquet import ParquetWarehouse

__all__ = ["ConnectorWarehouse", "Login", "ParquetWarehouse", "Warehouse"]
