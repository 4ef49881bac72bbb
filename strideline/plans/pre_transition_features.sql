-- Pre-transition rows with their six load features.
-- uses: window_labels
SELECT * FROM window_labels WHERE window_label IN ('pre_hrv_transition', 'pre_rhr_transition')
