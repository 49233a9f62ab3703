"""Row rules, joins, latest-row selection and key constraints over DataFrames."""
