"""Business analyses of the summary table: promotion candidates, vendor concentration and unsold inventory."""
