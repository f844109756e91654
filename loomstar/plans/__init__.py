"""Jobs composed from the operators: warehouse loads, full reports and incremental refreshes."""
