"""Data quality audits that detect issues in the raw table and measure their impact on metrics."""
