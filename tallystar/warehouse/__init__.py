"""The contract warehouse: schema, loading, maintenance and business reports."""
