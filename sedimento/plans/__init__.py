"""End-to-end jobs: publishing the silver table with its DQ history, and landing sources."""
