"""After-action analysis of entity positions and activity in decoded recordings."""
