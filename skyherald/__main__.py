from skyherald.cli import main

main()
