-- uses: stored
SELECT * EXCLUDE (ev, adj_ev, launch_angle, hit_distance, xwoba) FROM stored
