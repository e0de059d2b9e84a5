"""Jobs and reports built from the operators: cleaning, gold tables, profiles, refreshes."""
