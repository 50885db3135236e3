FROM {{sync_slot_overrides}}
