"""End-to-end jobs: load the relational model, build rollups and documents,
run report sets, and the folder-level entry points used to run one result."""
