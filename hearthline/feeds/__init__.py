"""One module per report type, each with the logic to parse its sheets and a ``load`` function to write the rows."""
