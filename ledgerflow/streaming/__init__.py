"""Payment streaming: publishing, consumption, storage and streaming materialized views."""
