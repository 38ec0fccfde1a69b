"""Writers for exports, warehouse tables and incrementally merged tables."""
