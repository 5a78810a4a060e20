"""Plans for materials, stock, stock history, open demand and supply planning."""
