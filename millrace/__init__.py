"""PySpark analytics for orders, stock, exports and customs in a wood-products supply chain."""

from millrace.settings import Exporter, Settings

__all__ = ["Exporter", "Settings"]
