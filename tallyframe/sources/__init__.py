"""Reading the raw tables with declared schemas, and writing result tables."""

from .schemas import SCHEMAS
from .tables import SchemaMismatch, Tables, read_table
from .sinks import write_table, read_written

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "read_table", "write_table", "read_written"]
