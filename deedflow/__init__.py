"""deedflow: a county property-records warehouse built as Spark DataFrame jobs.

Captured sales extracts (search-result rows and CSV files) and captured detail
pages are cleaned, keyed and loaded into a parcel dimension, a sales fact and
building-detail tables; work lists say which parcels still lack details.
"""

__all__ = ["session", "schemas"]
