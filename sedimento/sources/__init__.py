"""Reading inputs: stored tables, source manifests, bronze listings, archives,
XLSX workbooks, and downloads that run on executors."""
