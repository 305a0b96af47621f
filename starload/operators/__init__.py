"""DataFrame building blocks: mapping, joins, filters, latest versions, ranking,
quality checks, estimators and user-function columns."""
