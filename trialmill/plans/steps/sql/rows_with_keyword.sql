SELECT trial_id, conditions FROM trials WHERE contains(lower(conditions), 'diabetes')
