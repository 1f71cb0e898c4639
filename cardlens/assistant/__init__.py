"""SQL assistant: prompt building, model calls, read-only safety checks and log audits."""
