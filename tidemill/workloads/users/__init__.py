"""User table workloads: statement logs, audit trail, exports and database loads."""
