"""Reports built on the marts for analysts and dashboards."""
