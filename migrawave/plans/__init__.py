"""Query plans of the migration: eligibility, staging, validation, acknowledgement,
the wave pipeline, and reports over the same data."""
