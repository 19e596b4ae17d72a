"""Ad hoc analytical SQL queries over named tables."""
