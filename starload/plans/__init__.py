"""End-to-end jobs: star loads, daily loads, exports, layout, reports and audits."""
