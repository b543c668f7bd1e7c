SELECT * FROM ncmr_reports WHERE current_phase IN $usable_phases
